SELECT id,
       array_to_string([upper(word[1]) || word[2:]
                        FOR word IN string_split(lower(businessname), ' ')], ' ') AS businessname,
       businesstype, longitude, latitude, ratingvalue
FROM {located} WHERE businessname IS NOT NULL
