SELECT id, if(filled, longitude, pt.x) AS pt_x, if(filled, latitude, pt.y) AS pt_y,
       if(filled, 1000004326, pt.srid) AS pt_srid, filled
FROM (SELECT *, coalesce(pt IS NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90, false) filled
      FROM establishments)
