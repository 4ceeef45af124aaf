-- The open-data files with their body as JSON, which is null if the body isn't valid.
SELECT * EXCLUDE (body), (CASE WHEN json_valid(body) THEN body END)::JSON AS document
FROM open_data_files
