SELECT * EXCLUDE (pt) FROM establishments
