SELECT * FROM {sku_pricing_history}
