SELECT DISTINCT
    sku_id, warehouse_id, snapshot_date AS latest_snapshot_date,
    on_hand_units, reserved_units, in_transit_units, available_units,
    ifnull(open_po_units, 0) AS open_po_units,
    available_units + in_transit_units + ifnull(open_po_units, 0) AS inventory_position
FROM {latest_snapshot_rows}
LEFT JOIN {open_po_units} USING (sku_id, warehouse_id)
