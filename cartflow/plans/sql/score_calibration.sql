WITH ranked AS (
    SELECT
        recovered,
        rank() OVER (ORDER BY propensity_score)
            + (count(*) OVER (PARTITION BY propensity_score) - 1) / 2 AS mid_rank
    FROM cart_recovery
),
rank_sum AS (
    SELECT
        count(*) FILTER (recovered) AS won,
        (sum(mid_rank) FILTER (recovered) - won * (won + 1) / 2) / nullif(won * (count(*) - won), 0)
            AS auc
    FROM ranked
)
SELECT
    propensity_score,
    count(*) AS carts,
    count(*) FILTER (recovered) AS recovered_carts,
    recovered_carts / carts AS recovery_rate,
    sum(recovered_carts) OVER from_top / sum(carts) OVER from_top AS precision_at_score,
    sum(recovered_carts) OVER from_top / nullif(sum(recovered_carts) OVER (), 0) AS recall_at_score,
    (SELECT auc FROM rank_sum) AS auc
FROM cart_recovery
GROUP BY propensity_score
WINDOW from_top AS (ORDER BY propensity_score DESC)
