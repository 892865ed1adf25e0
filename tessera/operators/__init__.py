"""DataFrame-to-DataFrame raster operators: tiling, resampling, pyramids, catalog, rendering."""
