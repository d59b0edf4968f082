SELECT record_id, id, businessname, businesstype, ratingvalue, latitude, longitude,
                  scoreh, scores, scorem, url
FROM {checked_records}
