"""Policy status over time, retention and new business."""
