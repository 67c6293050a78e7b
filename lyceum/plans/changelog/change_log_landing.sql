WITH changes AS (SELECT * FROM $changes),
images AS (
    SELECT seq, image,
           map(json_keys(line -> image), [
               if(json_type((line -> image) -> name) IN ('OBJECT', 'ARRAY'), payload::JSON, line) -> image ->> name
               FOR name IN json_keys(line -> image)
           ]) AS fields
    FROM changes, unnest(['data', 'old']) AS images(image)
    WHERE json_type(line -> image) = 'OBJECT'
)
SELECT seq, db AS source_db, source_table, change_type, fresh.fields AS new_values, former.fields AS old_values,
       ts, event_time::VARCHAR AS event_time
FROM changes
LEFT JOIN (SELECT * FROM images WHERE image = 'data') AS fresh USING (seq)
LEFT JOIN (SELECT * FROM images WHERE image = 'old') AS former USING (seq)
