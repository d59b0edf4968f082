SELECT id, cell_id, cell_row, cell_col FROM {hexagon_members} WHERE radius = 200
