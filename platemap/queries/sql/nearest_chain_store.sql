WITH distances AS (
    SELECT a.id, b.id AS store_id,
           {ground_distance(a.longitude; a.latitude; b.longitude; b.latitude)} AS m
    FROM {located} a, {located} b WHERE NOT a.is_chain AND b.is_chain),
nearest AS (
    SELECT id, min(struct_pack(mm := round(m, 3), store_id, m)) AS best FROM distances GROUP BY id)
SELECT id, best.store_id, best.m AS distance_m
FROM {located} LEFT JOIN nearest USING (id) WHERE NOT is_chain
