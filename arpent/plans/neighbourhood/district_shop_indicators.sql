-- Shop totals and densities per record of the best available census.
WITH counted AS (
    SELECT *, coalesce((record ->> 'population_2010')::BIGINT, 0) AS people,
           coalesce(list_sum((record ->> [
               'hypermarche', 'supermarche', 'grande_surface_de_bricolage'
           ])::BIGINT[]), 0)::BIGINT AS large,
           coalesce(list_sum((record ->> [
               'superette', 'epicerie', 'boulangerie', 'boucherie_charcuterie',
               'produits_surgeles', 'poissonnerie'
           ])::BIGINT[]), 0)::BIGINT AS food,
           coalesce(list_sum((record ->> [
               'librairie_papeterie_journaux', 'magasin_de_vetements',
               'magasin_d_equipements_du_foyer', 'magasin_de_chaussures',
               'magasin_d_electromenager_et_de_mat_audio_video', 'magasin_de_meubles',
               'magasin_d_articles_de_sports_et_de_loisirs', 'magasin_de_revetements_murs_et_sols',
               'droguerie_quincaillerie_bricolage', 'parfumerie', 'horlogerie_bijouterie',
               'fleuriste', 'magasin_d_optique', 'station_service'
           ])::BIGINT[]), 0)::BIGINT AS special
    FROM {{census_records}}
)
SELECT arrondissement, nom_arrondissement, source_donnees, people AS population_2010,
       large + food + special AS total_commerces, large AS grandes_surfaces,
       food AS commerces_alimentaires, special AS commerces_specialises,
       round_even(100000 * total_commerces / nullif(people, 0), 0) / 10 AS densite_total,
       round_even(100000 * large / nullif(people, 0), 0) / 10 AS densite_grandes_surfaces,
       round_even(100000 * food / nullif(people, 0), 0) / 10 AS densite_alimentaires,
       round_even(100000 * special / nullif(people, 0), 0) / 10 AS densite_specialises,
       (record ->> '$.geo_point_2d.lat')::DOUBLE AS lat,
       (record ->> '$.geo_point_2d.lon')::DOUBLE AS lon
FROM counted
