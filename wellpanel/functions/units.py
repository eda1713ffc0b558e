"""Unit systems, and conversion of values and headers between them."""

import re
import unicodedata
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Conversion(NamedTuple):
    """A target unit and the conversion to it: ``value * factor + offset``."""

    unit: str
    factor: float = 1.0
    offset: float = 0.0

    @property
    def suffix(self) -> str:
        """The unit as a column name suffix: ``m³/day`` becomes ``m3_day``."""
        return "_".join(
            re.findall("[a-z0-9]+", unicodedata.normalize("NFKC", self.unit).lower())
        )


UnitSystem = Mapping[str, Conversion]

# Conversion factors from oilfield units. Each system has its own precision, so they are defined separately.
# If a header contains two units, the one listed first takes precedence.

# Metric units, with rates per day.
METRIC_DAILY: UnitSystem = {
    "ft": Conversion("m", 0.3048),
    "psi": Conversion("Pa", 6894.76),
    "mD": Conversion("m²", 9.86923e-16),
    "BOPD": Conversion("m³/day", 0.158987),
    "MSCF/day": Conversion("m³/day", 28.3168),
    "BWPD": Conversion("m³/day", 0.158987),
    "bbl/day/psi": Conversion("m³/day/Pa", 0.158987 / 6894.76),
    "bbl/kW": Conversion("m³/kW", 0.158987),
    "bbl/ft": Conversion("m³/m", 0.158987 / 0.3048),
    "scf/bbl": Conversion("m³/m³", 0.1781076),
    "mm/s": Conversion("mm/s"),
    "L/hr": Conversion("m³/s", 2.77778e-7),
    "%": Conversion("fraction", 0.01),
    "°C": Conversion("°C"),
    "Hz": Conversion("Hz"),
    "A": Conversion("A"),
}

# SI base units, with rates per second and temperatures in kelvin.
SI_BASE: UnitSystem = {
    "ft": Conversion("m", 0.3048),
    "psi": Conversion("Pa", 6894.76),
    "mD": Conversion("m²", 9.869e-16),
    "L/hr": Conversion("m³/s", 2.7778e-7),
    "mm/s": Conversion("m/s", 0.001),
    "BOPD": Conversion("m³/s", 1.84e-6),
    "MSCF/day": Conversion("m³/s", 0.000327),
    "BWPD": Conversion("m³/s", 1.84e-6),
    "BPD": Conversion("m³/s", 1.84e-6),
    "scf/bbl": Conversion("m³/m³", 0.1781),
    "bbl/day/psi": Conversion("m³/s/Pa", 2.67e-10),
    "bbl/kW": Conversion("m³/kW", 0.158987),
    "bbl/ft": Conversion("m³/m", 0.158987 / 0.3048),
    "°C": Conversion("K", offset=273.15),
    "%": Conversion("fraction", 0.01),
    "Hz": Conversion("Hz"),
    "A": Conversion("A"),
    "bool": Conversion("bool"),
}

# The SI units customary in reservoir engineering, with pressures in MPa.
RESERVOIR_SI: UnitSystem = {
    "ft": Conversion("m", 0.3048),
    "psi": Conversion("MPa", 0.00689476),
    "mD": Conversion("m²", 9.86923e-16),
    "BOPD": Conversion("m³/day", 0.158987),
    "MSCF/day": Conversion("m³/s", 0.00032774),
    "BWPD": Conversion("m³/day", 0.158987),
    "%": Conversion("fraction", 0.01),
    "°C": Conversion("K", offset=273.15),
}


def header_conversion(header: Column, system: UnitSystem) -> Column:
    """Return ``(si_header, factor, offset)`` for the unit in a header's parentheses, or null if none is recognised."""
    cases = [
        F.when(
            header.contains(f"({unit})"),
            F.struct(
                F.replace(
                    header, F.lit(f"({unit})"), F.lit(f"({conversion.unit})")
                ).alias("si_header"),
                F.lit(conversion.factor).alias("factor"),
                F.lit(conversion.offset).alias("offset"),
            ),
        )
        for unit, conversion in system.items()
    ]
    return F.coalesce(*cases)
