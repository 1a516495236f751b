import pytest

from chronolake.errors import LakeError
from chronolake.lake import catalog
from chronolake.plans import gold
from tests.support import extracts, order, rows


def test_rejects_unsafe_schema_name(lake):
    with pytest.raises(LakeError, match="unsafe"):
        catalog.publish_tables(lake, gold="gold`; drop schema silver")
    assert catalog.refresh_catalog(lake) == []
