SELECT * RENAME (seasonality_flag AS is_seasonal) FROM dim_skus
