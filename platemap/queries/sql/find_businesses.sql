SELECT id, layer.businessname, e.businesstype, e.longitude, e.latitude,
       pt.x AS pt_x, pt.y AS pt_y, e.ratingvalue
FROM {export_business_layer} layer JOIN establishments e USING (id)
WHERE starts_with(lower(e.businessname), 'tavo')
ORDER BY e.longitude, id
