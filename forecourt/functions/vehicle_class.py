"""Decoding of four-letter ACRISS vehicle class codes: size, body type, transmission, and fuel/air conditioning."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column, map_lookup
from forecourt.functions.text import empty_to_null

# Label for each letter, spelled as it appears in reports.
SIZES = {
    "M": "Mini",
    "N": "Mini Elite",
    "E": "Economy",
    "H": "Economy Elite",
    "C": "Compact",
    "D": "Compact Elite",
    "I": "Intermediate",
    "J": "Intermediate Elite",
    "S": "Standard",
    "R": "Standard Elite",
    "F": "Fullsize",
    "G": "Fullsize Elite",
    "P": "Premium",
    "U": "Premium Elite",
    "L": "Luxury",
    "W": "Luxury Elite",
    "O": "Oversize",
    "X": "Special",
}
BODY_TYPES = {
    "B": "2-3 puertas",
    "C": "2-4 puertas",
    "D": "4-5 puertas",
    "W": "Wagon",
    "V": "Van",
    "L": "Limousine",
    "S": "Sport",
    "T": "Convertible",
    "F": "SUV",
    "J": "Open Air",
    "X": "Especial",
    "Z": "Especial",
    "P": "Pickup regular",
    "Q": "Pickup cabina extendida",
    "E": "Coupe",
    "M": "Monospace",
    "R": "Recreational",
    "H": "Motorhome",
    "Y": "2 ruedas",
    "N": "Roadster",
    "G": "Crossover",
    "K": "Truck",
}
TRANSMISSIONS = {
    "M": "Manual",
    "N": "Manual 4WD",
    "C": "Manual AWD",
    "A": "Automatica",
    "B": "Automatica 4WD",
    "D": "Automatica AWD",
}
# Each fuel type has two letters: the first for vehicles with air conditioning, the second for those without.
FUEL_TYPES = {
    ("R", "N"): "Gasolina",
    ("D", "Q"): "Diesel",
    ("H", "I"): "Hibrido",
    ("E", "C"): "Electrico",
    ("L", "S"): "LPG/GLP",
    ("A", "B"): "Hidrogeno",
    ("M", "F"): "Multi-fuel",
    ("V", "Z"): "Hibrido enchufable",
    ("U", "X"): "Etanol",
}
# Size letters from smallest to largest, used to classify upgrades and downgrades.
SIZE_ORDER = "MECISRFPL"


def _decode_letter(
    code: ColumnOrName, position: int, mapping: dict, value_type: str = "string"
) -> Column:
    # Upper-case ASCII only: Unicode upper-casing would turn letters such as the dotless i into valid ones.
    letter = F.translate(
        F.substring(code, position, 1), ascii_lowercase, ascii_uppercase
    )
    return F.when(F.length(code) == 4, map_lookup(letter, mapping, value_type))


def class_size(code: ColumnOrName) -> Column:
    return _decode_letter(code, 1, SIZES)


def decode_class_code(code: ColumnOrName) -> dict[str, Column]:
    """Decode a class code into its four attributes. Unknown letters and codes of the wrong length give null."""
    return {
        "class_size": class_size(code),
        "body": _decode_letter(code, 2, BODY_TYPES),
        "gearbox": _decode_letter(code, 3, TRANSMISSIONS),
        "fuel": _decode_letter(
            code,
            4,
            {letter: fuel for pair, fuel in FUEL_TYPES.items() for letter in pair},
        ),
    }


def has_air_conditioning(code: ColumnOrName) -> Column:
    return _decode_letter(
        code,
        4,
        {letter: letter == pair[0] for pair in FUEL_TYPES for letter in pair},
        "boolean",
    )


def class_label(code: ColumnOrName) -> Column:
    """Concatenate the decoded attributes into a label, falling back to the raw code if none can be decoded."""
    label = F.concat_ws(" · ", *decode_class_code(code).values())
    return F.coalesce(empty_to_null(label), empty_to_null(code))


def class_change(reserved: ColumnOrName, delivered: ColumnOrName) -> Column:
    """Classify the change from the reserved class to the delivered class. Sizes not in `SIZE_ORDER` rank lowest."""
    reserved = as_column(reserved)
    delivered = as_column(delivered)
    size_order = F.lit(list(SIZE_ORDER))
    rank_diff = F.array_position(size_order, delivered.substr(1, 1)) - F.array_position(
        size_order, reserved.substr(1, 1)
    )
    return (
        F.when(reserved == delivered, "MATCH")
        .when(rank_diff > 0, "UPGRADE")
        .when(rank_diff < 0, "DOWNGRADE")
        .when(rank_diff == 0, "CAMBIO_LATERAL")
    )
