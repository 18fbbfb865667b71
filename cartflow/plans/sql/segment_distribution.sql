SELECT
    segment,
    count(propensity_score) AS carts,
    carts / nullif(sum(carts) OVER (), 0) AS share
FROM (VALUES ('cold'), ('warm'), ('hot')) AS segments (segment)
LEFT JOIN archived_carts USING (segment)
GROUP BY segment
