SELECT * FROM mirror_labels
