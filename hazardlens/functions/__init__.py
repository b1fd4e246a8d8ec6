"""Column-level helpers shared by the operators."""

from hazardlens.functions.numeric import band, clamp01, down, nan_to_null, round_half_up, up
from hazardlens.functions.text import hazard_normal_form, location_normal_form, strip_ws

__all__ = ["band", "clamp01", "down", "nan_to_null", "round_half_up", "up",
           "hazard_normal_form", "location_normal_form", "strip_ws"]
