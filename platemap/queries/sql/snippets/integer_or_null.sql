-- The text $1 as the integer type $2.
try_cast(regexp_extract($1, '^\s*([+-]?\d+)\s*$', 1) AS $2)
