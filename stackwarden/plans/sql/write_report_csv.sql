SELECT metadata_value_id,
       concat(metadata_value_id, ',', '"' || resource_id || '"', ',',
              CASE WHEN resource_type_id = 2 THEN 't' WHEN resource_type_id <> 2 THEN 'f' END, ',',
              CASE WHEN text_value = '' OR regexp_matches(text_value, '[,"\r\n]')
                   THEN '"' || replace(text_value, '"', '""') || '"' ELSE text_value END
       ) AS csv_record
FROM metadatavalue
