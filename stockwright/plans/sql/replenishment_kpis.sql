SELECT
    ifnull(sum(cost_savings_vs_textbook), 0) AS total_savings,
    ifnull(sum(expected_total_cost), 0) AS total_expected_cost,
    count(*) FILTER (needs_reorder) AS pairs_to_reorder
FROM {replenishment_view}
