-- Every SKU with its primary vendor and its class's policy.
SELECT *
FROM dim_skus
LEFT JOIN dim_vendors ON vendor_id = primary_vendor_id
LEFT JOIN (VALUES ('A', 0.98e0, 12.5e0), ('B', 0.95, 5), ('C', 0.90, 2))
    policy(abc_class, target_service_level, class_penalty) USING (abc_class)
