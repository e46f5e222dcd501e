WITH quarters AS (
    SELECT
        vendor_id, date_trunc('quarter', po_date)::DATE AS po_quarter, count(*) AS po_count,
        avg(contract_lead_time_days) AS avg_contract_days,
        avg(actual_lead_time_days) AS avg_actual_days
    FROM {po_contract_as_of}
    WHERE contract_lead_time_days IS NOT NULL AND actual_lead_time_days IS NOT NULL
    GROUP BY ALL
)
SELECT
    q.*, q.avg_contract_days - p.avg_contract_days AS contract_shift_days,
    q.avg_actual_days - p.avg_actual_days AS actual_shift_days
FROM quarters q
LEFT JOIN quarters p ON p.vendor_id = q.vendor_id AND p.po_quarter + INTERVAL 3 MONTH = q.po_quarter
