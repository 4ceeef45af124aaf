-- The number of stored sales that break each rule.
SELECT type_anomalie, count(id) AS total
FROM (SELECT unnest(['prix_m2_aberrant', 'surface_aberrante', 'prix_total_aberrant',
                     'Nombre de pièces incohérent', 'coordonnees_manquantes',
                     'coordonnees_hors_paris']) AS type_anomalie)
LEFT JOIN {{sales_anomaly_rows}} USING (type_anomalie)
GROUP BY type_anomalie
