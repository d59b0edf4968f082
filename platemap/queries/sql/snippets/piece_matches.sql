-- Whether a piece of the model applies to the value x.
CASE kind WHEN 'null' THEN x IS NULL WHEN 'lt' THEN x < bound
          WHEN 'le' THEN x <= bound ELSE kind = 'else' END
