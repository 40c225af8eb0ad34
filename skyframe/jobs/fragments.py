"""SQL fragments shared by the statements that describe job results."""

# The cleaning rule: required fields present, no NaN position/altitude/speed, callsign not 'NaN'.
KEPT_PREDICATE_SQL = (
    "icao24 IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL "
    "AND geoaltitude IS NOT NULL AND velocity IS NOT NULL AND callsign IS NOT NULL "
    "AND NOT isnan(lon) AND NOT isnan(lat) AND NOT isnan(geoaltitude) AND NOT isnan(velocity) "
    "AND callsign <> 'NaN'"
)

STATE_COLUMNS_SQL = (
    "alert, baroaltitude, callsign, geoaltitude, heading, icao24, lastcontact, lastposupdate, lat, lon, "
    "onground, spi, squawk, time, velocity, vertrate"
)

TABLE_COLUMNS_SQL = STATE_COLUMNS_SQL + ", hour"
