"""Equipment bills of materials (BOMs): lines, classification, content comparison and loads."""
