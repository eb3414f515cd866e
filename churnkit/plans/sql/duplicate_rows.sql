SELECT (SELECT count(*) FROM subscribers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers))
  AS exact_duplicate_rows
