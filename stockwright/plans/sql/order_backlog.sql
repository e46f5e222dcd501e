SELECT
    warehouse_id, sum(backlog_count)::BIGINT AS backlog_count_30d,
    sum(backlog_units)::BIGINT AS backlog_units_30d
FROM {backlog_aging}
GROUP BY ALL
