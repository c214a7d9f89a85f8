"""Table maintenance plans for layout, repair and retention."""
