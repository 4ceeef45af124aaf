"""Generate a short French description of an address's surroundings.

The text is built solely from the surroundings document, so it reports only counts, names and
distances, and can't make claims about safety, noise or prices.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.geo import is_valid_point
from arpent.functions.text import collapse_whitespace
from arpent.plans.neighbourhood.proximity import CATEGORIES

# Singular and plural nouns for each place category; all are masculine.
_NOUNS = {
    "transport": ("arrêt de transport en commun", "arrêts de transport en commun"),
    "commerce": ("commerce", "commerces"),
    "education": ("établissement d'enseignement", "établissements d'enseignement"),
    "sante": ("service de santé", "services de santé"),
}
_SERVICES = ("commerce", "education", "sante")
_NO_COORDINATES_MESSAGE = "La position de cette adresse est inconnue : ses alentours ne peuvent pas être décrits."


def _format_count(category: str) -> Column:
    """Format a category's count, e.g. ``3 commerces``, or return null if it is zero."""
    count, (singular, plural) = F.col(CATEGORIES[category][0]), _NOUNS[category]
    plural_text = F.format_string(f"%d {plural}", count)
    return F.when(count == 1, f"un {singular}").when(count > 1, plural_text)


def _get_nearest_place(category: str) -> Column:
    return F.get(CATEGORIES[category][1], 0)


def _format_place_name(place: Column) -> Column:
    return collapse_whitespace(place["nom"])


def _format_list(parts: list[Column]) -> Column:
    """Join the non-null parts as ``a, b et c``, or return null if all are null."""
    non_null_parts = F.array_compact(F.array(*parts))
    last = F.try_element_at(non_null_parts, F.lit(-1))
    size = F.size(non_null_parts)
    prefix = F.array_join(F.slice(non_null_parts, 1, size - 1), ", ")
    return F.when(size > 1, F.concat(prefix, F.lit(" et "), last)).otherwise(last)


def _build_sentence(*parts: Column | str) -> Column:
    """Concatenate the parts, or return null if any is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def _build_transport_sentence(radius_metres: float) -> Column:
    address = F.coalesce(
        _build_sentence("du ", F.col("adresse_normalisee")), F.lit("de cette adresse")
    )
    prefix = _build_sentence(
        f"Dans un rayon de {radius_metres:g} m autour ", address, ", "
    )
    stop = _get_nearest_place("transport")
    line_count = F.size(stop["lignes"])
    line_label = F.when(line_count == 1, "ligne ").when(line_count > 1, "lignes ")
    lines = _build_sentence(line_label, F.array_join(stop["lignes"], ", "))
    stops_text = _build_sentence(
        "on recense ",
        _format_count("transport"),
        " ; le plus proche, ",
        _format_place_name(stop),
        " (",
        F.concat_ws(" ; ", stop["type"], lines),
        "), est à ",
        stop["distance_metres"],
        " m.",
    )
    no_stops_text = F.lit(f"aucun {_NOUNS['transport'][0]} n'est recensé.")
    return F.concat(prefix, F.coalesce(stops_text, no_stops_text))


def describe_surroundings(radius_metres: float) -> Column:
    """Build a two- or three-sentence description of an address's surroundings.

    Expects the output of ``proximity.summarize_surroundings``, including ``adresse_normalisee``.
    """
    services_sentence = F.coalesce(
        _build_sentence(
            "Ce périmètre compte ",
            _format_list(list(map(_format_count, _SERVICES))),
            ".",
        ),
        F.lit(
            "Aucun commerce, établissement d'enseignement ou service de santé n'y est recensé."
        ),
    )
    nearest_labels = [
        _build_sentence(
            _format_place_name(_get_nearest_place(category)),
            f" ({_NOUNS[category][0]}, ",
            _get_nearest_place(category)["distance_metres"],
            " m)",
        )
        for category in _SERVICES
    ]
    nearest_sentence = _build_sentence(
        "Au plus près : ", _format_list(nearest_labels), "."
    )
    text = F.concat_ws(
        " ",
        _build_transport_sentence(radius_metres),
        services_sentence,
        nearest_sentence,
    )
    return F.when(is_valid_point("latitude", "longitude"), text).otherwise(
        _NO_COORDINATES_MESSAGE
    )
