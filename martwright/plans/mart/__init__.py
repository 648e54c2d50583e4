"""Build, deploy and analyse the spare-parts mart, which holds the BOM items of equipment in spare-part trees."""
