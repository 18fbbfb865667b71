-- The segment of every score that has one.
SELECT
    score::INTEGER AS propensity_score,
    CASE WHEN score <= 50 THEN 'cold' WHEN score <= 75 THEN 'warm' ELSE 'hot' END AS segment
FROM generate_series(1, 100) AS scores (score)
