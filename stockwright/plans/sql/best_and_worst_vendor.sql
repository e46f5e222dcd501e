SELECT
    first(vendor_id ORDER BY rank, vendor_id) AS best_vendor_id,
    min(composite_score) AS best_score,
    first(vendor_id ORDER BY rank DESC, vendor_id) AS worst_vendor_id,
    max(composite_score) AS worst_score
FROM {score_vendors}
WHERE composite_score IS NOT NULL
