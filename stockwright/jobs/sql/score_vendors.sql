WITH filled AS (
    SELECT
        vendor_id, vendor_name, contract_lead_time_days,
        ifnull(actual_lead_time_avg, contract_lead_time_days) AS actual_lead_time_avg,
        ifnull(actual_lead_time_std, 0) AS actual_lead_time_std,
        ifnull(late_arrival_rate, 0) AS late_arrival_rate,
        defect_rate, nullif(contract_lead_time_days, 0) AS agreed
    FROM {vendor_scorecard}
), scored AS (
    SELECT
        * EXCLUDE (agreed),
        list_median([0, 100, ifnull(100 * (actual_lead_time_avg - agreed) / agreed, 0)])
            AS score_lead_time_overshoot,
        100 * late_arrival_rate AS score_late_arrival,
        if(defect_rate IS NULL, NULL, list_median([0, 100, 1000 * defect_rate])) AS score_defect,
        list_median([0, 100, ifnull(100 * actual_lead_time_std / agreed, 0)]) AS score_variance,
        0.3 * (score_lead_time_overshoot + score_late_arrival + score_defect)
            + 0.1 * score_variance AS composite_score
    FROM filled
)
SELECT *, rank() OVER (ORDER BY round(composite_score, 9) NULLS LAST)::INT AS rank FROM scored
