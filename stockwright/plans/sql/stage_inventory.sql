SELECT *, on_hand_units - reserved_units AS available_units FROM fact_inventory_snapshot
