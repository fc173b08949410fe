"""DataFrame transformations. They do not publish tables; ``layerload.plans`` writes their results."""
