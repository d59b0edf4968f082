SELECT * EXCLUDE (pt), pt.x AS pt_x, pt.y AS pt_y, pt.srid AS pt_srid FROM establishments
