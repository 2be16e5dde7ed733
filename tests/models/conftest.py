import pytest

from spotwatt.operators.features import build_feature_series
from tests.support import from_pandas
