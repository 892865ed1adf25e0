"""Input tables, header and window validation, and raster scans."""
