"""Column-level helpers shared by operators and reports."""

from editlake.functions.numeric import percent, ratio, round_half_away
from editlake.functions.text import is_blank, strip_ws
from editlake.functions.labels import namespace_label, quartile_label, risk_level, war_status

__all__ = [
    "percent", "ratio", "round_half_away", "is_blank", "strip_ws",
    "namespace_label", "quartile_label", "risk_level", "war_status",
]
