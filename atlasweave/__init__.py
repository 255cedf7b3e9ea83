"""atlasweave: administrative hierarchies from map extracts, as Spark DataFrame jobs.

The package turns a decoded map extract (node, way and relation versions) into raw
boundary, road and place tables, links every administrative unit to the unit that
contains it, attaches roads to the units around their midpoints, and publishes level
tables, address labels, data-quality reports and a property graph.

Layout:

- ``functions``: column expressions (name normalisation, geometry measures, anchors).
- ``operators``: DataFrame -> DataFrame operators (containment joins, hierarchy,
  graph projection, element history, analytics).
- ``sources``: readers and writers (typed tables, graph CSV, table copies, PBF files).
- ``plans``: whole jobs (import, rebuild, graph, checks, refresh) and the named
  queries that run them over a folder of tables.
- ``streaming``: Structured Streaming versions of the import and attachment steps.
"""

__version__ = "0.1.0"
