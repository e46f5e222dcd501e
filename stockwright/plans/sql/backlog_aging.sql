SELECT
    warehouse_id, if(age < 7, '0-6', if(age < 14, '7-13', '14-29')) AS age_bucket,
    count(*) AS backlog_count,
    ifnull(sum(units_ordered - units_fulfilled), 0)::BIGINT AS backlog_units
FROM (SELECT *, max(order_date::DATE) OVER () - order_date::DATE AS age FROM fact_orders)
WHERE age < 30 AND (units_fulfilled = 0 OR units_fulfilled < units_ordered)
GROUP BY ALL
