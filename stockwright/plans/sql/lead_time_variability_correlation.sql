WITH spreads AS (
    SELECT contract_lead_time_days AS agreed, round(stddev(arrival_offset_days), 9) AS spread
    FROM dim_vendors JOIN {stage_purchase_orders} USING (vendor_id)
    WHERE agreed IS NOT NULL
    GROUP BY vendor_id, agreed
    HAVING count(arrival_offset_days) >= 2
), ranks AS (
    SELECT
        (rank() OVER (ORDER BY agreed) + count(*) OVER (ORDER BY agreed)) / 2 AS x,
        (rank() OVER (ORDER BY spread) + count(*) OVER (ORDER BY spread)) / 2 AS y
    FROM spreads
)
SELECT
    count(*) AS vendor_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS spearman,
    (spearman > 0.2) IS TRUE AS passed
FROM ranks
