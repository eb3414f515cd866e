SELECT run_id, model_name, Customer_ID, score, score >= 0.5 AS flagged FROM holdout_scores
