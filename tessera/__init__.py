"""tessera: a Spark-native raster tiling engine.

It turns scanned GeoTIFF headers and their pixel windows into Web Mercator map
tiles, zoom pyramids, stored Z-ordered Parquet layers and rendered PNG/JPEG
images, and answers tables of tile requests. Every operator is a DataFrame
transform or a Spark job; Python runs only inside tasks for image codecs and
for turning sparse pixel lists into dense tile arrays.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
