-- Shop scores from 4 to 10, by the mean rank of each density.
WITH indicators AS (
    SELECT row_number() OVER () AS record, arrondissement, source_donnees,
           coalesce(COLUMNS('^densite_[ags]'), 0)
    FROM {{district_shop_indicators}}
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY family ORDER BY density)
                  + (count(*) OVER (PARTITION BY family, density) - 1) / 2 AS mean_rank,
           count(*) OVER (PARTITION BY family) AS n
    FROM indicators UNPIVOT (density FOR family IN (COLUMNS('^densite_')))
), scored AS (
    SELECT *, if(n = 1, 100, round(40 + 60 * (mean_rank - 1) / (n - 1)))::INT * 0.1 AS score
    FROM ranked
), scores AS (
    SELECT record, arrondissement, source_donnees,
           max(score) FILTER (family = 'densite_alimentaires') AS daily,
           max(score) FILTER (family = 'densite_specialises') AS variety,
           max(score) FILTER (family = 'densite_grandes_surfaces') AS large
    FROM scored GROUP BY ALL
)
SELECT arrondissement, source_donnees, daily::DOUBLE AS score_proximite,
       variety::DOUBLE AS score_diversite, large::DOUBLE AS score_grandes_surfaces,
       round(0.45 * daily + 0.35 * variety + 0.20 * large, 1)::DOUBLE AS score_arrondissement
FROM scores
