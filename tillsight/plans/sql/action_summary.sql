SELECT *
FROM action_cells
