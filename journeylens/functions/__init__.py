"""Column-expression helpers: safe ratios, scaling and the geodesic distance."""
