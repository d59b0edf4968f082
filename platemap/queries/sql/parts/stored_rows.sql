-- The establishments with the point as two columns.
SELECT * EXCLUDE (pt), pt.x AS pt_x, pt.y AS pt_y FROM establishments
