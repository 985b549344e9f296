"""gridfall: gridded rainfall and satellite-imagery analytics on Spark DataFrames.

Raster tiles are rows (a tile key plus a dense ``array<double>`` of cells); every
statistic, regrid and join is expressed with the DataFrame API so that Catalyst
plans it and Spark partitions, shuffles and spills it.
"""

__all__ = ["session", "tables"]
