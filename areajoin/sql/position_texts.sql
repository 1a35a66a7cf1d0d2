-- Every pair of coordinate texts on a sighting, estimate or project that is a position.
SELECT lng, lat, a.units AS x, b.units AS y, a.single AS fx, b.single AS fy
FROM (
    SELECT lng, lat FROM project_info
    UNION SELECT longitude, latitude FROM visitor_map
    UNION SELECT home_longitude, home_latitude FROM device_home
    UNION SELECT work_longitude, work_latitude FROM device_work
) JOIN numerals a ON lng = a.text JOIN numerals b ON lat = b.text
