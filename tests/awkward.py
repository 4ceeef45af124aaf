"""Small edge-case input tables: boundary values, ties, duplicates, nulls and malformed text.

All people, addresses, pages and log lines are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from itertools import count, product

NOON = datetime(2026, 6, 16, 12)
TRICKY_TEXT = ' a "quoted", semi;colon\r\nsecond\nline \\ # 😀 '


def add_sequential_ids(id_column: str, rows: list[dict]) -> list[dict]:
    """Return the rows with a sequential ID column starting at 1."""
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def sale_record(**changes) -> dict:
    return {
        "id_mutation": "2023-1",
        "date_mutation": "2023-03-15",
        "nature_mutation": "Vente",
        "valeur_fonciere": "500000",
        "code_departement": "75",
        "code_postal": "75011",
        "type_local": "Appartement",
        "surface_reelle_bati": "50",
        "nombre_pieces_principales": "2",
        "longitude": "2.38",
        "latitude": "48.86",
        "nom_commune": "Paris 11e",
        "adresse_nom_voie": "RUE DES ESSAIS",
        "file_year": 2023,
    } | changes


def flat_sale(**changes) -> dict:
    return {
        "id_mutation": "2025-1",
        "date_mutation": datetime(2025, 3, 15).date(),
        "annee_vente": 2025,
        "mois_vente": 3,
        "valeur_fonciere": 500_000,
        "prix_m2": 10_000,
        "surface_reelle_bati": 50,
        "nombre_pieces_principales": 2,
        "type_local": "Appartement",
        "code_postal": "75011",
        "arrondissement": 11,
        "nom_commune": "Paris 11e",
        "adresse_nom_voie": "RUE DES ESSAIS",
        "longitude": 2.35,
        "latitude": 48.86,
    } | changes


def raw_advert(**changes) -> dict:
    return {
        "source": "site_a",
        "type": "Appartement",
        "prix": "550 000 €",
        "surface": "54 m²",
        "nb_pieces": "3 pièces",
        "localisation": "PARIS 75018",
        "details": "Plein sud",
        "date_scraping": NOON,
    } | changes


def published_advert(**changes) -> dict:
    return {
        "source": "site_c",
        "type": "Appartement",
        "prix": 550_000,
        "surface": 50,
        "nb_pieces": 2,
        "localisation": "75015",
        "prix_m2": 11_000,
        "date_scraping": NOON,
    } | changes


def make_account(account_id: int, role: str = "user", **changes) -> dict:
    return {
        "id": account_id,
        "email": f"user{account_id}@mail.example",
        "role": role,
        "is_active": True,
        "created_at": datetime(2025, 1, 1),
        "updated_at": datetime(2025, 1, 1),
    } | changes


def prediction(user_id: int, created_at: datetime = NOON, **changes) -> dict:
    return {
        "user_id": user_id,
        "surface": 40,
        "nb_pieces": 2,
        "arrondissement": 11,
        "predicted_price": 420_000,
        "created_at": created_at,
    } | changes


def address(user_id: int, created_at: datetime = NOON, **changes) -> dict:
    return {
        "user_id": user_id,
        "address": "71 Rue des Essais",
        "latitude": 48.86,
        "longitude": 2.35,
        "created_at": created_at,
    } | changes


def make_request(
    kind: str, user_id: int | None = None, minute: int = 0, **fields
) -> dict:
    received_at = NOON + timedelta(minutes=minute)
    return {"kind": kind, "user_id": user_id, "received_at": received_at, **fields}


def make_name_change(
    user_id: int | None,
    sent_fields: list | None,
    first_name: str | None = None,
    last_name: str | None = None,
    minute: int = 0,
) -> dict:
    payload = {
        "sent_fields": sent_fields,
        "first_name": first_name,
        "last_name": last_name,
    }
    return {
        "user_id": user_id,
        "received_at": NOON + timedelta(minutes=minute),
        **payload,
    }


def candidate(**changes) -> dict:
    return {
        "label": "1 Rue des Essais 75004 Paris",
        "score": 0.979341818,
        "type": "housenumber",
        "postcode": "75004",
        "city": "Paris",
        "lon": 2.35,
        "lat": 48.86,
    } | changes


def document(dataset: str, body, origin: str = "open_data", day: int = 1) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "dataset": dataset,
        "origin": origin,
        "fetched_at": NOON.replace(day=day),
        "body": text,
    }


def log_line(seconds: float = 0, **changes) -> str:
    """Return a JSON log line for a request that completed `seconds` after noon."""
    entry = {
        "timestamp": (NOON + timedelta(seconds=seconds)).isoformat() + "+00:00",
        "event": "api_request_completed",
        "http_method": "GET",
        "http_route": "/annonces",
        "http_status_code": 200,
        "duration_ms": 40.0,
        "client_ip": "10.0.0.1",
    }
    return json.dumps(entry | changes)


def _make_variants(factory, **values_by_field) -> list[dict]:
    """Return one row per value, overriding a single field of the default row each time."""
    return [
        factory(**{field: value})
        for field, values in values_by_field.items()
        for value in values
    ]


def _sale_records() -> list[dict]:
    numeric_edge_cases = [
        None,
        "",
        "NaN",
        "inf",
        "1e999",
        "12,5",
        "12d",
        "0x1p4",
        "-0",
        ".",
    ]
    rows = _make_variants(
        sale_record,
        valeur_fonciere=[
            *numeric_edge_cases,
            " 5e5 ",
            "+500000.005",
            "149999.99",
            "150000",
            "1250000",
        ],
        surface_reelle_bati=["0", "8.99", "20", "166.67", "300"],
        nombre_pieces_principales=["0", "0.5", "2.9", "-1", "1e12", None],
        longitude=[*numeric_edge_cases, "10000", "-9999.5", "2.3800005"],
        code_postal=["75011.0", " 75116 ", "92100", "7.5e4", "75", "75011,0", None],
        date_mutation=[
            "2023-02-30",
            "2023-3-5",
            "2023-03-15 ",
            "15/03/2023",
            "2024-02-29",
            None,
        ],
        id_mutation=["NA", "na", "x" * 50, "x" * 51, None],
        nom_commune=["None", "é" * 100, "é" * 101],
        adresse_nom_voie=[TRICKY_TEXT, "", " "],
        code_departement=["92", " 75", None],
        type_local=["appartement", None],
        file_year=[2023, 2023, 2024],
    )
    return [*rows, sale_record(file_year=2021, latitude=None), {"file_year": 2019}]


def _flat_sales() -> list[dict]:
    rows = _make_variants(
        flat_sale,
        prix_m2=[-5, 0, 999.99, 1000, 1999.99, 2000, 15999.99, 16000, 40000, 40000.01],
        valeur_fonciere=[0, 49_999.99, 50_000, 200_000, 1_500_000.01, 5_000_000.01],
        surface_reelle_bati=[
            -1,
            0,
            15.99,
            16,
            20,
            20.01,
            100,
            100.01,
            160,
            160.01,
            300.01,
        ],
        nombre_pieces_principales=[-1, 0, 5, 2_000_000_000],
        arrondissement=[-1, 0, 15, 21],
        latitude=[None, 48.8, 48.83, 48.880001, 48.900001],
        adresse_nom_voie=[TRICKY_TEXT, ""],
        id_mutation=["2025-10", "2025-9", "É"],
    )
    ties = [
        flat_sale(
            date_mutation=datetime(2025, month, 1).date(),
            prix_m2=price,
            arrondissement=month,
            nombre_pieces_principales=4,
        )
        for month, price in [(1, 10000.49), (1, 10000.51), (2, 10001.49), (2, 10001.51)]
    ]
    return add_sequential_ids(
        "id", [*rows, *ties, flat_sale(latitude=0, longitude=None, annee_vente=2021)]
    )


def _listing_pages() -> list[dict]:
    cards = [
        '<h3 class="wide title">Maison • 4 PIÈCES - 54,5 M2</h3><span class="price-m2">9 000</span>'
        '<span class="price bold"><em>1&nbsp;200</em> 000 €</span><small class="price">2</small>'
        '<span class="place">paris75011</span><p class="blurb">Métro &lt; 5 min &amp;lt; 9</p>',
        '<a href="/paris/75001">Lien</a>'
        '<div class="where">Parisien Paris&nbsp;11e <b>nord</b></div>'
        '<h3 class="title"> </h3><div class="facts"></div> appartement 2 pieces 30.5m²',
        '<ul class="fact"><li class="fact">3</li><li class="fact x">pièces 12 m2</li></ul>'
        '<i class="fact">8,5 m²</i><b class="tag"> </b><b class="tag">cave</b><b class="tag">é</b>',
        '<pre>x</pre><p></p><p>second</p><span data-class="price">1</span>'
        + "😀 " * 100,
        "",
    ]
    page = (
        '<article class="card-promo"><h3 class="title">Publicité</h3></article>'
        + "".join(
            f'<article id="{index}" class="featured card">{card}</article>'
            for index, card in enumerate(cards)
        )
    )
    sites = ["site_a", "site_b", "site_c", "site_d", "site_e", "Site_A"]
    combinations = product(sites, [page, page, None, "<html></html>"])
    url = "https://x.example"
    rows = [{"source": site, "url": url, "html": html} for site, html in combinations]
    return add_sequential_ids("page_id", rows)


def _scraped_listings() -> list[dict]:
    rows = _make_variants(
        raw_advert,
        prix=[
            "550 000,50 € FAI 3%",
            "1.234.567 €",
            "€ 5",
            "550000€",
            "50 000 €",
            "0",
            None,
        ],
        surface=["54,5 M2", "0 m²", "non disponible", "240 m²", "240,01", "24"],
        prix_m2=["soit 10 185 € / m2", "10185,125", "10185,135", "1 €/M2"],
        nb_pieces=["STUDIO 2", "T2 bis", "pièces", "99999999999", "0"],
        type=[
            "Péniche",
            "Parking à vendre",
            " box  a louer à Paris",
            "N/A",
            None,
            "x" * 51,
        ],
        localisation=[
            "Paris 11ème",
            "Paris 11è",
            "1er arrondissement",
            "Paris 75116",
            "21e",
            "12 rue X",
            "Paris75011",
            "é75011",
            "PARIS",
            " Non Renseigné ",
            "123 rue",
            "Neuilly",
            None,
        ],
        details=[TRICKY_TEXT, " NaN\n", "", None],
        source=["site_c", "site_d", "Site_A", "", "s" * 101],
        date_scraping=[None, NOON + timedelta(days=1)],
    )
    descriptions = [
        "Appartement 3 PIÈCES 54 m² 550 000\n€",
        "beau studio 20,5m2 10 185 € / m²",
        "bonne localisation 9 €",
        "1 2 3 " * 3000 + "fin 3 pieces, 60 m2, 600 000 €, 10 000 €/m2",
    ]
    overrides = {"type": "Hôtel", "prix": None, "surface": "n/a", "nb_pieces": ""}
    return add_sequential_ids(
        "id", [*rows, *(raw_advert(details=text, **overrides) for text in descriptions)]
    )


def _published_listings() -> list[dict]:
    rows = _make_variants(
        published_advert,
        prix=[
            -1,
            0,
            49_999.99,
            249_999.99,
            250_000,
            2_999_999.99,
            3_000_000,
            10_000_000.01,
        ],
        surface=[0, 8.99, 16, 20, 120, 160.01, 500.01],
        nb_pieces=[-1, 0, 5, 7],
        prix_m2=[1999.99, 50_000, 50_000.01],
        source=["site_a", "Site_C", "é"],
    )
    locations = [
        "",
        "5",
        "75",
        "75011",
        "75000",
        "75021",
        "75116",
        "Paris",
        "Paris 75011",
        "75011 ",
    ]
    rows += [
        published_advert(source="site_b", localisation=location)
        for location in locations
    ]
    rows += [
        published_advert(
            prix=1_000_000.5 + offset, surface=f"54.{offset % 10}5", prix_m2=12_000
        )
        for offset in range(50)
    ]
    return add_sequential_ids("id", rows)


def _accounts() -> list[dict]:
    return [
        make_account(1, "admin"),
        make_account(2, "super_admin"),
        make_account(3, "admin", is_active=False),
        make_account(4, "Admin", email="Élise@Mail.example", last_name="n" * 101),
        make_account(5, email="élise@mail.example"),
        make_account(6, email="Owner@Office.example", is_active=False),
        make_account(7),
        make_account(8, email="  "),
        make_account(9, email="e" * 256),
    ]


def _purge_cutoff_timestamps() -> list[datetime]:
    cutoff = datetime(2025, 6, 16)
    return [
        cutoff,
        cutoff - timedelta(microseconds=1),
        *[cutoff - timedelta(days=9)] * 11,
    ]


def _prediction_history() -> list[dict]:
    rows = [prediction(7, timestamp) for timestamp in _purge_cutoff_timestamps()]
    rows += [
        prediction(99),
        prediction(5, surface=0),
        prediction(5, surface=-3, nb_pieces=0),
    ]
    rows += [prediction(1, arrondissement=21, predicted_price=-1), prediction(3)]
    return add_sequential_ids("id", rows)


def _address_history() -> list[dict]:
    before_cutoff = datetime(2024, 1, 1)
    rows = [
        address(7, before_cutoff, address=text)
        for text in ("", " ", "court", "12345678", "😀" * 9)
    ]
    points = [
        (90, 0),
        (89.999, 170),
        (0, 180),
        (0, -179.999),
        (91, 2.35),
        (48.86, 362.35),
    ]
    rows += [address(5, latitude=lat, longitude=lon) for lat, lon in points]
    return add_sequential_ids(
        "id", [*rows, address(99), address(1, datetime(2025, 6, 16))]
    )


def _app_requests() -> list[dict]:
    flats = [
        (9, 1, 1),
        (300, 12, 20),
        (8.99, 0, 21),
        (None, None, None),
        (float("nan"), 2, 11),
    ]
    rows = [
        make_request(
            "predict",
            caller_id,
            surface=area,
            nombre_pieces=rooms,
            arrondissement=district,
        )
        for caller_id in (7, 3, None)
        for area, rooms, district in flats
    ]
    geocoder_responses = [
        None,
        [],
        [None],
        [candidate()],
        [candidate(score=None, label=None)],
        [candidate(lat=None)],
        [candidate(lat=95.0)],
        [candidate(lon=1234.5)],
        [candidate(type="street"), candidate()],
        [candidate(postcode="75116")],
        [candidate(city="Lyon")],
        [candidate(city=None)],
    ]
    rows += [
        make_request("geocode", 7, adresse=" 1  rue\n", candidates=response)
        for response in geocoder_responses
    ]
    rows += [
        make_request("geocode", caller_id, adresse=text, candidates=[candidate()])
        for caller_id, text in [
            (3, "rue"),
            (None, "rue"),
            (7, "ab"),
            (7, None),
            (7, "a" * 201),
        ]
    ]
    emails = [
        "new@mail.example",
        " NEW@mail.example ",
        "ÉLISE@mail.example",
        "elise@mail.example",
        "a@b.c",
        "a@b",
        "a b@mail.example",
        "a@b@c.d",
        "x" * 250 + "@a.com",
        None,
    ]
    rows += [
        make_request("register", email=email, first_name=" ", last_name=" X ")
        for email in emails
    ]
    rows += [
        make_request("register", minute=-9, email="new@mail.example", role="user"),
        make_request(
            "register", minute=-9, email="new@mail.example", first_name=" " * 101
        ),
        make_request("register", minute=-5, email="a@b.c"),
    ]
    id_pairs = list(product((1, 3, 4, 6, 7, 99, None), (1, 2, 6, 7, 99, None)))
    rows += [
        make_request("set_role", caller_id, target_user_id=target_id, role="admin")
        for caller_id, target_id in id_pairs
    ]
    rows += [
        make_request("set_role", 1, target_user_id=7, role=role)
        for role in ("user", "Admin", None)
    ]
    rows += [make_request("set_role", 2, minute=-1, target_user_id=7, role="admin")]
    rows += [
        make_request("delete_account", caller_id, target_user_id=target_id)
        for caller_id, target_id in id_pairs
    ]
    rows += [
        make_request("delete_account", 2, minute=-1, target_user_id=target_id)
        for target_id in (1, 7)
    ]
    for caller_id, target_id, minute in product(
        (7, 1, 3, None), (1, 18, None), (0, -1)
    ):
        rows.append(
            make_request(
                "delete_prediction",
                caller_id,
                minute,
                prediction_id=target_id,
                address_id=2,
            )
        )
        rows.append(
            make_request("delete_address", caller_id, minute, address_id=target_id)
        )
    requests = add_sequential_ids("request_id", [*rows, make_request("Predict", 7)])
    return requests + requests[::3]


def _profile_requests() -> list[dict]:
    name_fields = ["first_name", "last_name"]
    rows = [
        make_name_change(caller_id, name_fields, "A", "B")
        for caller_id in (7, 3, 99, None)
    ]
    rows += [
        make_name_change(5, fields, "C")
        for fields in (None, [], [None], ["role"], ["First_Name"])
    ]
    rows += [
        make_name_change(7, ["last_name"] * 2, "x" * 101, "\u202f😀 \n"),
        make_name_change(7, name_fields, "early", "early", minute=-1),
        make_name_change(4, ["last_name"], last_name=" "),
        make_name_change(1, name_fields, "😀" * 100),
        make_name_change(2, name_fields, "x" * 100 + " "),
    ]
    return add_sequential_ids("request_id", rows) * 2


def _map_elements() -> list[dict]:
    ids = count(1)

    def element(tags, lat=48.861, lon=2.351, **changes) -> dict:
        return {
            "type": "node",
            "id": next(ids),
            "lat": lat,
            "lon": lon,
            "tags": tags,
        } | changes

    bakery = {"shop": "bakery", "name": "Fournil"}
    school = {
        "shop": "vacant",
        "amenity": "school",
        "school:FR": "lycée",
        "name": "",
        "brand": "B",
    }
    rows = [
        element({"shop": "bakery"}, id=100),
        element(bakery, id=100),
        element(bakery | {"name": "Renamed"}, id=100),
        element(school, type="way", id=100, center={"lat": 48.859, "lon": 2.349}),
        element(school, center={"lat": 48.859, "lon": None}),
        element(
            {"shop": "", "amenity": "pharmacy", "school:FR": "x", "operator": " O "}
        ),
        element({"amenity": "bar", "name": "Bar"}),
        element(None),
        element(bakery, lat=float("nan")),
        element(bakery, lat=91.0),
        element(bakery, lat=89.998, lon=-10.0),
        element(bakery, lat=0.0, lon=179.998),
        *(
            element(bakery, lat=48.86 + offset, lon=2.35)
            for offset in (0.004496, 0.004498)
        ),
        *(element(bakery) for _ in range(7)),
    ]
    return add_sequential_ids("row_id", rows)


def _open_data_files() -> list[dict]:
    def record(district, population=10_000, **fields) -> dict:
        return {
            "departement_commune": 75100 + district,
            "population_2010": population,
            **fields,
        }

    records = [
        record(1, supermarche=10, superette=100, fleuriste=50, libelle_de_commune=[]),
        record(2, superette=50, fleuriste=50, libelle_de_commune=["Deux", "Paris"]),
        record(2, 200_000, epicerie=1, parfumerie=3, libelle_de_commune="Deux bis"),
        record(
            21,
            0,
            boulangerie=None,
            libelle_de_commune="",
            geo_point_2d={"lat": 48, "lon": 2.3},
        ),
        {"departement_commune": None},
        None,
        "{}",
        5,
    ]
    census_bodies = [
        {"data": {"results": records}},
        {"results": records[:1]},
        {"data": None},
        {"data": {}, "results": records},
        {"results": None},
        {"results": "[{}]"},
        records,
        '{"results": [{}]} trailing',
        '{"results": [{',
        "",
        {"data": {"results": [1]}},
    ]
    stop = {
        "stop_id": "s1",
        "stop_name": "Un",
        "stop_lat": "48.8605",
        "stop_lon": "2.3505",
    }
    stops = [
        stop | {"stop_lat": None, "stop_name": "Unplaced", "mode": "Tram"},
        stop | {"mode": "Metro", "shortname": "9"},
        stop | {"mode": "Bus", "shortname": "10", "pointgeo": {"lat": 1.5, "lon": 1.5}},
        stop
        | {"stop_id": "", "stop_name": None, "mode": "", "pointgeo": {"lat": 48.8601}},
        stop | {"stop_id": "far", "stop_lon": "181"},
        None,
        "text",
    ]
    stop_area = {"id": "", "name": None, "coord": {"lat": "48.86", "lon": "2.35"}}
    stop_area_with_lines = stop_area | {
        "commercial_modes": [
            {"name": "RER"},
            {"name": "Bus"},
            {"name": "Bus"},
            {"name": ""},
            None,
        ],
        "lines": [{"code": "", "name": "Nuit"}, {"code": "B"}, {}],
    }
    places_nearby = [
        None,
        {"stop_area": None},
        {"id": "outer", "distance": "far", "stop_area": stop_area},
        {"name": "Gare", "distance": "120", "stop_area": stop_area_with_lines},
        {"stop_area": stop_area | {"coord": {"lat": "", "lon": "2.35"}}},
    ]
    point = {"type": "Point", "coordinates": [2.5, 48.5]}
    features = [
        {"properties": {"c_ar": n}, "geometry": point} for n in (1, "x", 2, 2, None, 3)
    ]
    shapes_json = json.dumps(
        {"features": [None, 7, *features, {"properties": {"c_ar": 4}}]}
    )
    rows = [
        *(document("shop_census", body) for body in census_bodies),
        document("shop_census", records, "cache_local", day=2),
        document("shop_census", [record(9)], "cache_local"),
        document("shop_census", [record(9)], "snapshot_local", day=3),
        *(
            document("stop_lines", body)
            for body in ({"results": stops}, {"results": stops}, "<p>")
        ),
        *(
            document("stop_areas", body)
            for body in ({"places_nearby": places_nearby}, {"error": 1}, "{")
        ),
        document("district_shapes", shapes_json.replace(" ", ""), day=2),
        document("district_shapes", {"features": features[:1]}),
    ]
    return add_sequential_ids("file_id", rows)


def _api_log() -> list[dict]:
    valid_line = log_line()
    lines = [
        None,
        "",
        "plain text",
        "[]",
        "null",
        "{}",
        f"[{valid_line}]",
        valid_line[:-1],
        f"{valid_line} x",
    ]
    lines += [
        f"{valid_line},{valid_line}",
        valid_line.replace('"', "'"),
        f" {valid_line}\n",
        valid_line,
        valid_line,
    ]
    lines += _make_variants(
        log_line,
        timestamp=[
            "2026-06-16T12:00:00",
            "2026-06-16T14:00:00.5+02:00",
            "2026-06-16T12:00:00Z",
            "2026-06-16",
            "2026-02-30T12:00:00Z",
            "yesterday",
            None,
        ],
        http_status_code=["200", 200.5, None, 499, 600],
        duration_ms=["5", None, -0.1, 0, 50, 50.01, 5000, 5000.001, 12_345.678, 70_000],
        http_route=["/metrics", None, ""],
        event=["startup", None],
    )
    tracebacks = [
        "Traceback\n  at x\nstore.errors.Refused: a.b: c\n \n",
        "Stop",
        "a.: b",
        "",
        None,
    ]
    lines += [
        log_line(event="api_request_failed", exception=text) for text in tracebacks
    ]
    for route, slow_ms in [("/prediction/prix", 3_000), ("/geocodage/adresse", 25_000)]:
        lines += [log_line(3_600, http_route=route, duration_ms=slow_ms)]
        failure_offsets = [7_200, 7_200, 7_740, 9_000, 9_000, 9_480]
        lines += [
            log_line(offset, http_route=route, http_status_code=503)
            for offset in failure_offsets
        ]
    healthy_offsets = [0, 60, 120.000001, 130, 150, 400, 43_190, 43_260, 300_000]
    unhealthy_offsets = [
        -5,
        60,
        61,
        120,
        125,
        151,
        151,
        200,
        399,
        400,
        43_200,
        200_000,
        300_001,
    ]
    lines += [log_line(offset, http_route="/health") for offset in healthy_offsets]
    lines += [
        log_line(offset, http_route="/health", http_status_code=503)
        for offset in unhealthy_offsets
    ]
    lines += [log_line(500, http_route="/health", http_status_code=404)]
    return add_sequential_ids("line_id", [{"line": line} for line in lines])


TABLES = {
    "sale_records": _sale_records(),
    "flat_sales": _flat_sales(),
    "listing_pages": _listing_pages(),
    "scraped_listings": _scraped_listings(),
    "published_listings": _published_listings(),
    "accounts": _accounts(),
    "prediction_history": _prediction_history(),
    "address_history": _address_history(),
    "app_requests": _app_requests(),
    "profile_requests": _profile_requests(),
    "map_elements": _map_elements(),
    "open_data_files": _open_data_files(),
    "api_log": _api_log(),
}
