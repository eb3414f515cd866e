"""churnkit: subscriber-retention analytics as Spark DataFrame jobs.

Clean and audit a customer export, score no-model targeting rules and
classifiers on held-out rows, pick the decision threshold that minimises
the cost of contacting customers against the cost of losing them, and score
tables or streams of requests into retention lists.
"""

__version__ = "0.1.0"
