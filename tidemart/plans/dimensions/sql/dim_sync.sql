SELECT * FROM synced_cells
