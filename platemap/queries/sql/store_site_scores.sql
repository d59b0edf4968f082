SELECT id, raw_score, site_score FROM {scored_catchments}
