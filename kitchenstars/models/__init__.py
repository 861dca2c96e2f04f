"""Statistical models of ratings, demand, names and tags."""

from kitchenstars.models.attribution import product_rating_attribution
from kitchenstars.models.clusters import branch_demand_clusters
from kitchenstars.models.complaints import review_tag_prediction
from kitchenstars.models.effects import branch_brand_slot_effects
from kitchenstars.models.forecast import slot_demand_forecast
from kitchenstars.models.risk import low_rating_risk_model
from kitchenstars.models.spellings import gate_spelling_leaks, product_name_families
from kitchenstars.models.synonyms import tag_synonym_discovery

__all__ = [
    "branch_brand_slot_effects",
    "branch_demand_clusters",
    "gate_spelling_leaks",
    "low_rating_risk_model",
    "product_name_families",
    "product_rating_attribution",
    "review_tag_prediction",
    "slot_demand_forecast",
    "tag_synonym_discovery",
]
