-- Number of predictions and the latest one per day and district.
SELECT created_at::DATE AS jour, arrondissement,
       count(*) OVER (PARTITION BY jour, arrondissement) AS predictions, created_at AS last_at,
       predicted_price::DOUBLE AS last_price, surface::DOUBLE AS last_surface
FROM prediction_history
QUALIFY row_number() OVER (PARTITION BY jour, arrondissement ORDER BY created_at DESC, id DESC) = 1
