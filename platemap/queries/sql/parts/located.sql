-- Businesses with a point and coordinates in range, and whether they belong to the chain.
SELECT *, coalesce(starts_with(lower(businessname), 'tavo '), false) AS is_chain
FROM establishments
WHERE pt IS NOT NULL AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
