-- The hexagon of the grid coordinates u and v.
pow(u - floor(u + 0.5), 2) + 3 * pow(v - floor(v + 0.5), 2)
    <= pow(u - (floor(u) + 0.5), 2) + 3 * pow(v - (floor(v) + 0.5), 2) AS whole,
if(whole, floor(u + 0.5), floor(u) + 0.5) AS cu,
if(whole, floor(v + 0.5), floor(v) + 0.5) AS cv,
(2 * cv)::BIGINT AS cell_row, floor(cu)::BIGINT AS cell_col
