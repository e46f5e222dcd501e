SELECT * FROM {vendor_contract_history}
