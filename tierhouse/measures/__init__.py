"""KPI measures over the star schema, for any grouping, time grain, slicers and viewing user."""

from tierhouse.measures.evaluation import Request, evaluate
from tierhouse.measures.formulas import MEASURES
from tierhouse.measures.model import Filters, SalesModel

__all__ = ["MEASURES", "Filters", "Request", "SalesModel", "evaluate"]
