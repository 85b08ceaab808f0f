-- One row per item of each order's latest record.
SELECT * FROM record_lines SEMI JOIN latest_orders USING (order_uuid)
