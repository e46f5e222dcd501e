-- The standard normal quantile of each service level in the default policy.
SELECT *
FROM (VALUES (0.90e0, 1.2815515655446008e0), (0.95, 1.6448536269514715), (0.98, 2.053748910631822))
    factors(service_level, z_score)
