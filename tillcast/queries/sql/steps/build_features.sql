-- uses: build_feature_matrix
SELECT * FROM build_feature_matrix
