"""Raw tables in text formats."""

import pytest
from py4j.protocol import Py4JJavaError

from quarry.sources.tables import read_table
from tests.conftest import data_root

GOOD = {"csv": "hotel_id,hotel_name,hotel_type,city,rooms,opened_on\n1,\"Sea, Sun\",Resort Hotel,Faro,120,2001-05-01\n2,,City Hotel,Porto,,1999-01-01\n",
        "json": '{"hotel_id": 1, "hotel_name": "Sea, Sun", "hotel_type": "Resort Hotel", "city": "Faro", "rooms": 120, "opened_on": "2001-05-01"}\n'
                '{"hotel_id": 2, "hotel_type": "City Hotel", "city": "Porto", "opened_on": "1999-01-01", "more": 1}\n'}
# Malformed rows, made up for the test.
BAD = {"csv": "3,Inn,City Hotel,Porto,many,1999-01-01\n", "json": '{"hotel_id": "three"}\n'}


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_formats_follow_the_schema(spark, scratch_dir, fmt):
    path = f"{scratch_dir}/hotels.{fmt}"
    with open(path, "w") as f:
        f.write(GOOD[fmt])
    table = read_table(spark, scratch_dir, "hotels", fmt)
    assert table.schema == read_table(spark, f"{data_root()}/odd", "hotels").schema
    assert [(r.hotel_id, r.hotel_name, r.rooms, r.opened_on.year) for r in table.collect()] == [(1, "Sea, Sun", 120, 2001), (2, None, None, 1999)]
    with open(path, "a") as f:
        f.write(BAD[fmt])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_table(spark, scratch_dir, "hotels", fmt).collect()
