WITH pos AS {stage_purchase_orders}, months AS (
    SELECT DISTINCT date_trunc('month', po_date)::DATE AS score_month
    FROM pos
    WHERE po_date IS NOT NULL
), deliveries AS (
    SELECT
        score_month, vendor_id, defect_rate, nullif(contract_lead_time_days, 0) AS agreed,
        count(*) AS orders, count(*) FILTER (arrival_status = 'late') AS late,
        avg(actual_arrival_date - po_date) AS mean, stddev(actual_arrival_date - po_date) AS spread
    FROM pos
    JOIN dim_vendors USING (vendor_id)
    JOIN months ON po_date BETWEEN last_day(score_month) - 364 AND last_day(score_month)
    GROUP BY ALL
), scored AS (
    SELECT
        *,
        30 * list_median([0, 1, ifnull((mean - agreed) / agreed, 0)]) + 30 * late / orders
        + 30 * if(defect_rate IS NULL, NULL, list_median([0, 1, 10 * defect_rate]))
        + 10 * list_median([0, 1, ifnull(spread / agreed, 0)]) AS score
    FROM deliveries
), trend AS (
    SELECT
        score_month, count(score) AS vendors_scored, quantile_cont(score, 0.9) AS p90_score,
        sum(late) / sum(orders) AS late_rate
    FROM months LEFT JOIN scored USING (score_month)
    GROUP BY ALL
)
SELECT
    m.score_month, m.vendors_scored, m.p90_score, m.p90_score - p.p90_score AS p90_change,
    m.late_rate
FROM trend m LEFT JOIN trend p ON p.score_month + INTERVAL 1 MONTH = m.score_month
