"""Machine learning models. Each can be trained, saved, loaded and scored in separate runs."""
